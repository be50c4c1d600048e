-- Latest application per customer; a null date counts as latest; ties go to the larger id.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id
                               ORDER BY application_date DESC NULLS FIRST, application_id DESC) AS rn
  FROM application_form
) WHERE rn = 1
