FROM $item_history
