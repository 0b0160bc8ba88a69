"""Reports on revenue, products, deliveries, reviews and buyers."""
