SELECT cycle, sub_id, label FROM itemised_gifts
