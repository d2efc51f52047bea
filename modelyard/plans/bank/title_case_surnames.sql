-- Surnames without outer white space, each run of letters capitalised.
WITH stripped AS (
    SELECT row_no,
           regexp_replace(surname, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS surname
    FROM bank_customers
)
SELECT row_no,
       array_to_string(list_transform(
           regexp_extract_all(surname, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
           lambda r: if(regexp_matches(r, '[\p{Lu}\p{Ll}\p{Lt}]'), upper(r[1]) || lower(r[2:]), r)
       ), '') AS clean_surname
FROM stripped
