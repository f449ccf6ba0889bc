SELECT * FROM fct_inventory_movement
