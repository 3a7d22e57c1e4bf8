SELECT * FROM ${grouped_count} LEFT JOIN ${two_level_aggregate} USING (day)
