WITH details AS (
    SELECT *, nullif(trim(customer_name, ' '), '') AS a_name, @email(customer_email) AS an_email,
        @phone(customer_phone) AS a_phone,
        CASE WHEN customer_cpf BETWEEN 1 AND 99999999999 THEN lpad(customer_cpf::VARCHAR, 11, '0') END AS a_cpf,
        row_number() OVER (ORDER BY rating_dateTime NULLS FIRST, id) AS newness
    FROM @surveys WHERE customer_id IS NOT NULL
)
SELECT customer_id, arg_max(a_name, newness) AS name, arg_max(an_email, newness) AS email,
    arg_max(a_phone, newness) AS phone,
    arg_max(a_cpf, newness) AS cpf, count(*) AS n_surveys, count(DISTINCT store_id) AS n_stores,
    min(rating_dateTime) AS first_answer, max(rating_dateTime) AS last_answer
FROM details GROUP BY 1
