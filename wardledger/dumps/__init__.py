"""Discover, select, validate, restore, compare and write SQL text dumps.

The jobs operate on two tables: ``backup_files`` has one row per file in a site's backup folder, and
``dump_lines`` has one row per line of text. `folders` builds both from the file system. Dumps are
only parsed as data; their SQL statements are never executed.
"""
