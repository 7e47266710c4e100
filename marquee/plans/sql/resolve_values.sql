-- Each lower-cased advertiser name minus its last character, resolved to the nearest stored name.
WITH v AS (SELECT DISTINCT trim(client_name) AS value FROM advertiser),
p AS (SELECT DISTINCT substring(lower(value), 1, length(lower(value)) - 1) AS phrase FROM v WHERE length(value) > 3),
c AS (SELECT phrase, value, levenshtein(phrase, lower(value)) AS distance FROM p, v)
SELECT phrase, arg_min(value, (distance, value)) AS best, min(distance)::INTEGER AS distance FROM c GROUP BY phrase
