"""Tests for the wardledger library."""
