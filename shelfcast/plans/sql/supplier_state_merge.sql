-- The terms that one run over all change files leaves in force.
WITH changes AS {{supplier_change_archive}}
SELECT * FROM {{supplier_terms}}
