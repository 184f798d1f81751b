-- Distinct (username, password) of dot-free usernames.
SELECT DISTINCT username, password FROM app_user WHERE NOT contains(username, '.')
