WITH RECURSIVE held AS (
    SELECT DISTINCT customer_id, unnest([
        'cpf ' || CASE WHEN customer_cpf > 0 THEN customer_cpf END,
        'email ' || @email(customer_email),
        'phone ' || @phone(customer_phone)
    ]) AS identifier
    FROM raw_surveys WHERE customer_id IS NOT NULL
), usable AS (SELECT * FROM held QUALIFY count(*) OVER (PARTITION BY identifier) <= 10),
links AS (SELECT a.customer_id AS a, b.customer_id AS b FROM usable a JOIN usable b USING (identifier)),
reached AS (
    SELECT DISTINCT customer_id, customer_id AS member FROM held
    UNION
    SELECT customer_id, b FROM reached JOIN links ON a = member
)
SELECT customer_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY 1
