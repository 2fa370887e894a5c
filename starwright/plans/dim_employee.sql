-- Fourteen employee columns plus a key.
WITH dim_employee AS (
    SELECT row_number() OVER (ORDER BY employee_id NULLS FIRST, last_name NULLS FIRST, first_name NULLS FIRST, title NULLS FIRST, title_of_courtesy NULLS FIRST, birth_date NULLS FIRST, hire_date NULLS FIRST, address NULLS FIRST, city NULLS FIRST, region NULLS FIRST, postal_code NULLS FIRST, country NULLS FIRST, home_phone NULLS FIRST, reports_to NULLS FIRST) AS employee_key,
           employee_id, last_name, first_name, title, title_of_courtesy, birth_date, hire_date, address, city, region, postal_code, country, home_phone, reports_to
    FROM employees
)
SELECT * FROM dim_employee
