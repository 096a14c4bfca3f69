FROM delivered_sales
