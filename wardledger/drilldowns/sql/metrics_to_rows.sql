SELECT unnest(['All Lines', 'Live Lines', 'Paying Lines', 'Free Lines', 'Underpaid Lines']) AS metric,
       unnest([all_lines, live_lines, paying_lines, free_lines, underpaid_lines]) AS count
FROM ${scalar_counts}
