SELECT * FROM mirror_order_book
UNION ALL
SELECT * FROM order_book ANTI JOIN mirror_order_book USING (id)
