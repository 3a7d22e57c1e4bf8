-- Each row of each section becomes a map of texts by column name, which is then spread into cells.
WITH report_rows (sheet_no, section, row_no, cells) AS (
    SELECT 1, 'registration_counts',
           list_position(['Year', 'Month', 'Week', 'Today'], string_split(metric, ' ')[-1])::BIGINT,
           MAP {'metric': metric, 'count': count::TEXT}
    FROM ${registration_counts}
    UNION ALL
    SELECT 1, 'payer_segments', position,
           MAP {'metric': ['Total Patients', 'Exclusively Paying Patients', 'Exclusively Non-Paying Patients',
                           'Patients in Both Categories'][position],
                'count': [total_patients, exclusively_paying, exclusively_non_paying,
                both_categories][position]::TEXT}
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS position FROM ${payer_segments})
    UNION ALL
    SELECT 2, 'reconciliation_totals',
           row_number() OVER (ORDER BY service_id NULLS LAST, service_name NULLS FIRST),
           MAP {'service_id': service_id::TEXT, 'service_name': service_name,
                'total_quantity': total_quantity::TEXT,
                'total_amount_paid': total_amount_paid::TEXT,
                'expected_total_amount_paid': expected_total_amount_paid::TEXT,
                'patients_with_balance': patients_with_balance::TEXT,
                'total_amount_overdue': total_amount_overdue::TEXT}
    FROM ${reconciliation_totals}
    UNION ALL
    SELECT 2, 'returning_distribution_total', row_no,
           MAP {'distribution': distribution, 'count': count::TEXT, 'total_patients': total_patients::TEXT}
    FROM ${numbered_distribution}
    UNION ALL
    SELECT 2, 'visit_frequency_total', row_number() OVER (ORDER BY number_of_visits NULLS LAST),
           MAP {'number_of_visits': number_of_visits::TEXT, 'number_of_patients': number_of_patients::TEXT,
                'patients_with_more_visits': patients_with_more_visits::TEXT}
    FROM ${visit_frequency_total}
    UNION ALL
    SELECT 3, 'registrations_by_age_gender',
           row_number() OVER (
               ORDER BY list_position(['Under 5', '5-9', '10-14', '15-19', '20-24', 'Other'], age_group),
                        gender NULLS LAST),
           MAP {'age_group': age_group, 'gender': gender, 'total_patients': total_patients::TEXT}
    FROM ${registrations_by_age_gender}
    UNION ALL
    SELECT 4, 'revenue_by_age_service',
           row_number() OVER (ORDER BY total_amount_paid DESC NULLS LAST, age_group,
               service_name NULLS FIRST),
           MAP {'age_group': age_group, 'service_name': service_name,
                'total_amount_paid': total_amount_paid::TEXT}
    FROM ${revenue_by_age_service}
    UNION ALL
    SELECT 5, 'popular_services',
           row_number() OVER (ORDER BY total_quantity DESC NULLS LAST, service_name NULLS FIRST,
                                       service_price NULLS FIRST, price_type NULLS FIRST),
           MAP {'service_name': service_name, 'total_quantity': total_quantity::TEXT,
                'total_amount_paid': total_amount_paid::TEXT, 'service_price': service_price::TEXT,
                'price_type': price_type}
    FROM ${popular_services}
    UNION ALL
    SELECT 6, 'monthly_service_usage',
           row_number() OVER (ORDER BY year DESC NULLS LAST, strptime(month, '%B') DESC,
               service_name NULLS FIRST),
           MAP {'service_name': service_name, 'year': year::TEXT, 'month': month,
                'services_used_per_month': services_used_per_month::TEXT}
    FROM ${monthly_service_usage}
    UNION ALL
    SELECT 7, 'daily_revenue', row_number() OVER (ORDER BY transaction_date),
           MAP {'transaction_date': transaction_date::TEXT, 'total_collected': total_collected::TEXT}
    FROM ${daily_revenue}
    UNION ALL
    SELECT 8, 'daily_visits', row_number() OVER (ORDER BY registration_date),
           MAP {'registration_date': registration_date::TEXT,
                'total_registrations': total_registrations::TEXT,
                'total_returning_patients': total_returning_patients::TEXT,
                'total_visits': total_visits::TEXT}
    FROM ${daily_visits}
), report_cells AS (
    SELECT sheet_no, section, row_no, unnest(map_keys(cells)) AS column_name,
           unnest(map_values(cells)) AS plain
    FROM report_rows
)
SELECT sheet_no, section, row_no, column_name,
       CASE WHEN section <> 'popular_services' AND regexp_matches(column_name, 'amount|collected')
            THEN 'MWK ' || if(plain LIKE '-%', '-', '') || format('{:,}', ltrim(plain[:-4], '-')::HUGEINT)
                || plain[-3:]
            ELSE plain END AS cell_text
FROM report_cells
