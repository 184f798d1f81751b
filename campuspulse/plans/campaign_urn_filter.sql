-- Campaigns LIKE '%:2014:spring:%' and not LIKE '%:math:%', ignoring case.
SELECT id, urn, name FROM campaign WHERE urn ILIKE '%:2014:spring:%' AND NOT urn ILIKE '%:math:%'
