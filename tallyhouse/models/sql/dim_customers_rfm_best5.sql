select * exclude (best) from rfm_scorings where best = 5
