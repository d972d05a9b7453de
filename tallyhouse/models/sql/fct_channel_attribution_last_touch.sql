select * exclude (touch) from attributions where touch = 'last'
