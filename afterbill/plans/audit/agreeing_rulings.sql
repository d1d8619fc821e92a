-- The payment reasons that already say what an eligible or an ineligible ruling says.
SELECT *
FROM (VALUES
    (true, 'Full Payment Facilitated'),
    (true, 'Hit Annual TA Cap'),
    (false, 'Ineligible'),
    (false, 'Did Not Meet Corporate Requirement(s)')
) AS pairs(tuition_eligible, payment_reason)
