WITH layout (section, section_no, title, headers) AS (
    VALUES ('registration_counts', 1, 'Registered Patients', 'Metric|Count'),
           ('payer_segments', 2, 'Paying vs. Non-Paying Patients', 'Metric|Count'),
           ('reconciliation_totals', 3, 'Order Entries',
            'Service ID|Service Name|Total Quantity|Total Amount Paid|Expected Total Amount Paid|'
            || 'Patients With Outstanding Balance|Total Amount Overdue'),
           ('returning_distribution_total', 4, 'Returning Patients Distribution · 2024-01-15 to 2024-02-14',
            'Distribution|Count|Total Patients'),
           ('visit_frequency_total', 5, 'Frequency of The Returning Patients',
            'Number of Visits|Number of Patients|Patients With More Visits'),
           ('registrations_by_age_gender', 6, 'Registered Patient Age Groups',
               'Age Group|Gender|Total Patients'),
           ('revenue_by_age_service', 7, 'Service Profits By Age Group',
               'Age Group|Service Name|Total Amount Paid'),
           ('popular_services', 8, 'Popular Services',
            'Service Name|Total Quantity|Total Amount Paid|Service Price|Price Type'),
           ('monthly_service_usage', 9, 'Services Used Per Month',
               'Service Name|Year|Month|Services Used Per Month'),
           ('daily_revenue', 10, 'Daily Money Trend', 'Transaction Date|Total Collected'),
           ('daily_visits', 11, 'Daily Hospital Patient Visits',
            'Registration Date|Total Registrations|Total Returning Patients|Total Visits')
)
SELECT section, section_no, title, headers, count(DISTINCT row_no) AS row_count
FROM layout LEFT JOIN ${consolidated_report} USING (section)
GROUP BY ALL
