SELECT kpi, threshold::DOUBLE AS threshold, count(*) AS breach_count,
       'https://app.example ' || page AS action_link
FROM (
    SELECT 'margin' AS kpi, 8 AS threshold, '(Margin by program)' AS page FROM margin_breaches
    UNION ALL
    SELECT 'on_time_delivery', 95, '(On-time delivery)' FROM on_time_breaches
    UNION ALL
    SELECT 'oee', 75, '(Plant performance) | https://chat.example' FROM oee_breaches
)
GROUP BY ALL
