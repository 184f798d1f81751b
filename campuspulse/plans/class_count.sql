-- Classes LIKE '%lausd:2014:spring:%:science:%' and not LIKE '%:p1', ignoring case.
SELECT CAST(count(*) AS BIGINT) AS n_classes FROM school_class
WHERE urn ILIKE '%lausd:2014:spring:%:science:%' AND NOT urn ILIKE '%:p1'
