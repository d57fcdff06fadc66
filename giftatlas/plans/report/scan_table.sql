FROM voters
