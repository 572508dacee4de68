-- The enriched destinations table.
SELECT
    CASE trim(country, ' ')
        WHEN 'French Polynes' THEN 'French Polynesia'
        WHEN 'Surinam' THEN 'Suriname'
        WHEN 'United Arab Emirates (the)United Arab Emirates (the)' THEN 'United Arab Emirates'
        ELSE trim(country, ' ')
    END AS country,
    upper(trim(iata, ' ')) AS iata,
    CASE WHEN json_valid(name) THEN trim(name ->> 'dutch', ' ') END AS publicName_dutch,
    CASE WHEN json_valid(name) THEN trim(name ->> 'english', ' ') END AS publicName_english
FROM (
    SELECT *, regexp_replace(publicName, '''([^'']*)''|"((?:[^"\\]|\\.)*)"', '"\1\2"', 'g') AS name
    FROM raw_destinations
)
