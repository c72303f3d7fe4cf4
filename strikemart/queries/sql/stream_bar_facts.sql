SELECT * FROM bar_facts
