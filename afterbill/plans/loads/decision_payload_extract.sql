WITH parsed AS (
    SELECT id, supporting_information,
           CASE WHEN json_valid(supporting_information) THEN
               CASE WHEN json_type(supporting_information) = 'OBJECT' THEN supporting_information END
           END AS doc
    FROM payment_decisions
), ids AS (
    SELECT *, replace(json_extract_string(doc, '$.user.employeeId'), '"', '') AS employee_id,
              replace(json_extract_string(doc, '$.user.employerId'), '"', '') AS employer_uuid
    FROM parsed
)
SELECT id AS decision_id, employee_id, employer_uuid,
       CASE WHEN supporting_information IS NULL THEN 'missing'
            WHEN doc IS NULL THEN 'malformed'
            WHEN employer_uuid IS NULL THEN 'no_employer'
            WHEN employer_uuid IN (SELECT uuid FROM partners) THEN 'ok'
            ELSE 'unknown_employer' END AS status
FROM ids
