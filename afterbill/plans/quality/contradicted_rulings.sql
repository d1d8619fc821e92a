-- The payment reasons that say the opposite of an eligible or an ineligible ruling.
SELECT *
FROM (VALUES
    (false, 'Full Payment Facilitated', 'paid_though_ineligible'),
    (false, 'Hit Annual TA Cap', 'paid_though_ineligible'),
    (false, 'Hit funding cap', 'paid_though_ineligible'),
    (true, 'Ineligible', 'refused_though_eligible'),
    (true, 'Did Not Meet Corporate Requirement(s)', 'refused_though_eligible')
) AS pairs(tuition_eligible, payment_reason, finding)
