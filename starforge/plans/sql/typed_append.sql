SELECT billid, patientfullname, patientbirthdate, doctorfullname, appointmentdate, amount, billingdate, status
FROM billing
