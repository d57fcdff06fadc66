FROM donor_summaries
