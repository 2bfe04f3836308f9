-- Sign-up and greatest other address id per customer of the main companies.
SELECT customer_id, max(signup_address_id) AS signup_address_id, max(other_address_id) AS other_address_id
FROM subscribers WHERE company_class IN ('T', 'A') GROUP BY customer_id
