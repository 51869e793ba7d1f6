FROM $order_fact
