-- The dimension keys that have more than one distinct row.
-- uses: promote_dimensions
SELECT dimension,
    CASE dimension
        WHEN 'airlines' THEN nvls::VARCHAR WHEN 'aircraft_types' THEN iataMain ELSE iata
    END AS key_code,
    iataSub AS sub_code,
    count(*) AS variants, sum(copies)::BIGINT AS row_count, max(copies) AS commonest_count
FROM promote_dimensions
WHERE key_code IS NOT NULL AND (dimension <> 'aircraft_types' OR iataSub IS NOT NULL)
GROUP BY ALL
HAVING count(*) > 1
