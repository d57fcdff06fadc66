SELECT cycle, sub_id, recipient_id, cmte_nm FROM itemised_gifts
