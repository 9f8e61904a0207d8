{{complete_orders}}
