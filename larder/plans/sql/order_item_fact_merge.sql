FROM $order_item_fact
