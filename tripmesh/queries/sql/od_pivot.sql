-- uses: trip_rows
PIVOT (SELECT flow, local_date, centroidid_o, centroidid_d, strftime(local_time, 'at_%H%M') AS slot FROM trip_rows)
ON slot IN (
    'at_0000', 'at_0015', 'at_0030', 'at_0045', 'at_0100', 'at_0115', 'at_0130', 'at_0145',
    'at_0200', 'at_0215', 'at_0230', 'at_0245', 'at_0300', 'at_0315', 'at_0330', 'at_0345',
    'at_0400', 'at_0415', 'at_0430', 'at_0445', 'at_0500', 'at_0515', 'at_0530', 'at_0545',
    'at_0600', 'at_0615', 'at_0630', 'at_0645', 'at_0700', 'at_0715', 'at_0730', 'at_0745',
    'at_0800', 'at_0815', 'at_0830', 'at_0845', 'at_0900', 'at_0915', 'at_0930', 'at_0945',
    'at_1000', 'at_1015', 'at_1030', 'at_1045', 'at_1100', 'at_1115', 'at_1130', 'at_1145',
    'at_1200', 'at_1215', 'at_1230', 'at_1245', 'at_1300', 'at_1315', 'at_1330', 'at_1345',
    'at_1400', 'at_1415', 'at_1430', 'at_1445', 'at_1500', 'at_1515', 'at_1530', 'at_1545',
    'at_1600', 'at_1615', 'at_1630', 'at_1645', 'at_1700', 'at_1715', 'at_1730', 'at_1745',
    'at_1800', 'at_1815', 'at_1830', 'at_1845', 'at_1900', 'at_1915', 'at_1930', 'at_1945',
    'at_2000', 'at_2015', 'at_2030', 'at_2045', 'at_2100', 'at_2115', 'at_2130', 'at_2145',
    'at_2200', 'at_2215', 'at_2230', 'at_2245', 'at_2300', 'at_2315', 'at_2330', 'at_2345'
)
USING count(*)
