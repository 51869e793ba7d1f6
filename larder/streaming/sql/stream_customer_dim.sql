FROM $customer_dim
