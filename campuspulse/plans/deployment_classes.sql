-- Classes of deployment ('2014:fall', 'ecs', 0).
SELECT id, urn, name FROM school_class
WHERE regexp_matches(urn, ':lausd:.*2014:fall.*(ecs|seminar).*', 'i') AND NOT regexp_matches(urn, ' |Pilotnet', 'i')
