SELECT * FROM countme WHERE weeknum = (SELECT max(weeknum) FROM countme)
