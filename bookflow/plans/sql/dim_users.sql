SELECT user_id, age, age_group, country, city, region, full_location, is_full_profile FROM int_users
