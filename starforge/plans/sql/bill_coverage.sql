, policy AS (
    SELECT patientfullname, patientbirthdate, provider, policynumber, max(expirationdate) AS ends
    FROM insurancedetails GROUP BY ALL
)
SELECT b.billid, p.provider, p.policynumber, p.ends AS expirationdate, b.amount, b.status, p.ends IS NOT NULL AS covered
FROM billing b
LEFT JOIN policy p ON p.patientfullname = b.patientfullname AND p.patientbirthdate = b.patientbirthdate
    AND p.ends >= b.appointmentdate
