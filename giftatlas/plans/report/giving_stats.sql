SELECT cycle, person_key, total, largest, number_of_donations FROM donor_summaries
