SELECT delivery_id, d.customer.id AS customer_id, d.employee.id AS employee_id, d.store.id AS store_id
FROM survey_docs d
