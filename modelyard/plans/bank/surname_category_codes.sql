-- Each surname's position among the sorted distinct surnames, or -1 for null.
SELECT row_no, surname,
       if(surname IS NULL, -1, dense_rank() OVER (ORDER BY surname NULLS LAST) - 1) AS surname_code
FROM bank_customers
