-- Users with an age group and a profile-completeness flag.
SELECT user_id, age,
    CASE WHEN age IS NULL THEN 'Unknown' WHEN age < 13 THEN 'Child (0-12)' WHEN age < 20 THEN 'Teen (13-19)'
         WHEN age < 40 THEN 'Young Adult (20-39)' WHEN age < 60 THEN 'Adult (40-59)' ELSE 'Senior (60+)' END AS age_group,
    country, city, region, full_location,
    coalesce(age IS NOT NULL AND country <> 'Unknown' AND city <> 'Unknown', false) AS is_full_profile,
    ingested_at
FROM stg_users
