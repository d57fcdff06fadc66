SELECT cycle, person_key, list FROM donor_summaries
