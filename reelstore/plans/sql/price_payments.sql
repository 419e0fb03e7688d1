WITH /*BILLS*/
SELECT rental_id, coupon_id, employee_id, date_returned, status, amount FROM bills
