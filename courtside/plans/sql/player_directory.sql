-- Active players' names and ids.
SELECT id, full_name, first_name, last_name FROM active_players WHERE is_active
