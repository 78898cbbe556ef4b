-- Outages of two or more consecutive down polls.
SELECT * FROM ({host_outages}) WHERE polls >= 2
