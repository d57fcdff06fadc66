SELECT cycle, person_key, sub_id, amount, list FROM itemised_gifts JOIN donor_summaries USING (cycle, person_key)
