SELECT * FROM ${age_band_life_stage}
ORDER BY list_position(['Under 5', '6-17', '18-35', '36-50', 'Above 50', 'Unknown'], band), gender NULLS LAST
