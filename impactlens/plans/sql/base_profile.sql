-- Per judged key of both feeds: pooled centres, weekly standard deviations and bands.
SELECT * FROM ({base_profile_simple}) s
UNION ALL
SELECT * FROM ({base_profile_pfe}) p
