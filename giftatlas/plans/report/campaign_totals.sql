FROM donation_totals
