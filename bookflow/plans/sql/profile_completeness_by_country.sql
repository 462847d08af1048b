SELECT country, count(*) AS readers, count(*) FILTER (WHERE is_full_profile) AS full_profiles,
    count(*) FILTER (WHERE is_full_profile) / count(*) AS share
FROM dim_users GROUP BY country
