-- Credit students per term and home college, for up to four terms. Leave unused slots empty.
WITH credit_rows AS (
    SELECT student_id, upper(rtrim(term)) AS term, upper(rtrim(home_college)) AS home_college
    FROM {student_terms}
    WHERE upper(rtrim(enrolled)) = 'YES' AND upper(rtrim(instructional_area)) = 'SEMESTER CREDIT'
)
SELECT term, home_college, count(DISTINCT student_id) AS students
FROM credit_rows
WHERE term != ''
  AND term IN (upper(rtrim(:term1)), upper(rtrim(:term2)), upper(rtrim(:term3)), upper(rtrim(:term4)))
GROUP BY term, home_college
