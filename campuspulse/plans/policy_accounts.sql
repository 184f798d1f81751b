-- Accounts picked by class and name policy.
SELECT DISTINCT u.username, u.password
FROM app_user u JOIN class_member m ON m.user_id = u.id LEFT JOIN school_class c ON c.id = m.class_id
WHERE (u.enabled AND NOT contains(u.username, '.')
       AND (contains(lower(c.urn), 'account_policy') OR contains(lower(c.urn), 'ids')))
   OR contains(lower(u.username), 'pilotnet-') OR contains(lower(u.username), 'guest-')
