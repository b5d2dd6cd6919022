"""A small marketplace covering the edge cases: repeated reviews, missing payments,
unknown products, a bad timestamp, a missing order id and a person with three orders."""

ORDERS = """
order_id,customer_id,order_status,order_purchase_timestamp,order_delivered_customer_date,order_estimated_delivery_date
o1,c1,delivered,2017-01-01 23:00:00,2017-01-10 08:00:00,2017-01-10 00:00:00
o2,c2,delivered,2017-03-05 10:00:00,2017-03-08 09:00:00,2017-03-20 00:00:00
o3,c3,delivered,2017-09-02 09:00:00,2017-09-06 12:00:00,2017-09-15 00:00:00
o4,c4,delivered,2017-03-05 09:00:00,,2017-03-25 00:00:00
o5,c5,canceled,2017-03-10 12:00:00,,2017-03-30 00:00:00
o6,c7,delivered,not-a-date,2017-04-02 10:00:00,2017-04-10 00:00:00
,c6,delivered,2017-05-01 00:00:00,,
"""

ITEMS = """
order_id,order_item_id,product_id,seller_id,price,freight_value
o1,1,p1,s1,100,10
o1,2,p2,s1,50,5
o2,1,p1,s1,200,20
o3,1,p3,s1,110,5
o4,1,p9,s9,180,20
o5,1,p2,s1,40,4
o6,1,p1,s1,10,1
o9,1,p1,s1,7,1
"""

PAYMENTS = """
order_id,payment_sequential,payment_type,payment_installments,payment_value
o1,1,credit_card,3,165
o2,1,credit_card,1,220
o3,1,boleto,1,115
o4,1,boleto,1,189
o4,2,voucher,1,11
o5,2,voucher,1,44
o6,1,credit_card,1,11
"""

REVIEWS = """
review_id,order_id,review_score
r1,o1,2
r2,o2,4
r3,o2,3
r4,o3,
,o4,5
"""

CUSTOMERS = """
customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state
c1,u1,01001,sao paulo,sp
c2,u1,01001,SAO PAULO,SP
c3,u1,01001,sao paulo,sp
c4,u2,13840,mogi-guacu,sp
c5,u2,20010,rio de janeiro,rj
c6,u3,30110,belo horizonte,mg
c7,u2,13840,mogi-guacu,sp
"""

PRODUCTS = """
product_id,product_category_name,product_length_cm,product_height_cm,product_width_cm
p1,moveis,10,20,30
p2,brinquedos,10,,30
p3,,1,2,3
"""

TRANSLATION = """
product_category_name,product_category_name_english
moveis,furniture
"""

SELLERS = """
seller_id,seller_zip_code_prefix,seller_city,seller_state
s1,80010,curitiba,pr
"""

TABLES = {
    "shop_orders": ORDERS,
    "order_items": ITEMS,
    "order_payments": PAYMENTS,
    "order_reviews": REVIEWS,
    "shop_customers": CUSTOMERS,
    "products": PRODUCTS,
    "category_translation": TRANSLATION,
    "sellers": SELLERS,
}
