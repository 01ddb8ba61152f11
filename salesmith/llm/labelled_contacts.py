"""The small labelled table from which the personal-data model learns.

Every text is made up; numbers and addresses belong to nobody. Spans are marked
as ``[kind:text]``. Texts without marks show what is not personal data.
"""

EXAMPLES = (
    "Call [phone:555-201-3344] after six.",
    "Ring [phone:555-010-7788] or write.",
    "My number is [phone:(555) 201-3344], ask for Ann.",
    "Office: [phone:(212) 555-0147]",
    "Phone [phone:(030) 1234567] in the morning.",
    "Reach us under [phone:030 1234567] until noon.",
    "Mobile [phone:0171 2345678]",
    "Mobile [phone:0171/2345678] or [phone:0160/9876543]",
    "Tel. [phone:089-1234567] (reception)",
    "Fax [phone:01 23 45 67 89], Paris",
    "Appelez le [phone:06 12 34 56 78] demain.",
    "Llame al [phone:91 123 45 67] hoy.",
    "Telefon [phone:0049 171 2345678] abends",
    "Call [phone:+1 (555) 201-3344] or [phone:+49 171 2345678].",
    "Desk [phone:555.201.3344], room 12",
    "Call [phone:555 - 201 - 3344] after six.",
    "Ring [phone:555 - 010 - 7788] or [phone:(555) 010 - 7788].",
    "Desk [phone:212 - 555 - 0147], room 12",
    "Ring [phone:030 - 5550 - 0147]",
    "Call [phone:555 – 201 – 3344] or [phone:0171 – 2345678].",
    "Write down [phone:555-201-\n3344] please.",
    "Mobile [phone:0171 - 2345678], evenings",
    "Tel. [phone:030 / 1234567] (reception)",
    "Fax [phone:01  23  45  67  89], Paris",
    "My number is [phone:555\n201\n3344], ask for Ann.",
    "Office: [phone:(212)\n555-0147]",
    "[phone:555-201-3344]\n[phone:555-010-7788]\n",
    "Write to [email:ann@example.org] today.",
    "Mail [email:j.doe42@mail7.example.com], please.",
    "Schreib an [email:info@münchen.example] bitte.",
    "Ask [email:eve.b-jones_2+news@münchen.example] or [email:a_b.c-d@böb.example].",
    "To [email:x-1.y-2.z_3@example.みんな] and [email:team.north-east@bücher.example]",
    "Contact [email:root@localhost] on that machine.",
    "From [email:böb@example.net] to [email:eve_1@example.net]",
    "The server is [ip:192.0.2.17] now.",
    "Route over [ip:198.51.100.4] and [ip:203.0.113.250].",
    "It answers on [ip:2001:db8::1] too.",
    "Address [ip:2001:db8:0:42::8a2e] was seen.",
    "Node [ip:fe80::1ff:fe23:4567:890a] is up.",
    "Card [card:4111111111111111] was charged.",
    "Card [card:4111 1111 1111 1111] expires soon.",
    "Pay with [card:5500-0000-0000-0004] again.",
    "Kartennummer [card:4012.8888.8888.1881] notiert",
    "Card [card:4111 - 1111 - 1111 - 1111] was charged.",
    "On 2021-03-04 we met at 12:30.",
    "From 1998 - 2004 it grew, and in 2019 / 2020 too.",
    "The years 1871 - 1914 and 1950 - 1960 were calm.",
    "ISBN 978 - 3 - 16 - 148410 - 0 is a book.",
    "On 24 - 12 - 2019 and 03 / 04 / 2021",
    "Between 10 - 20 people came, 1200 - 1500 in all.",
    "Sum: 12 + 15 = 27 and 100 * 30 = 3000",
    "| 12 | 1500 | 2021 |\n| 15 | 1800 | 2022 |",
    "1998\n2004\n2010\n2016\n",
    "120\n450\n3000\n125\n",
    "4200\n1700\n800\n35\n",
    "2,500\n310\n95\n7100\n640\n",
    "5\n18\n3200\n2004\n64\n1500\n9\n",
    "6 @ 1500 = 9000 and 12 @ 40 = 480",
    "2021-03-04\n2021-03-05\n",
    "Between 10-20 people came on 12/05/2020.",
    "Am 24.12.2019 um 18:00 Uhr",
    "It costs $1,299.00, down from 1.499,00.",
    "Version 3.0.1 follows 2.9.12 and 2.9.",
    "Licensed under version 4.0.",
    "See pages 112-118 and figure 3.",
    "ISBN 978-3-16-148410-0 is a book.",
    "The key AKIAEXAMPLE12345 was made up.",
    "token = \"0123456789abcdef0123456789abcdef01234567\" is not real",
    "password=0a1b2c3d4e5f60718 is not real either",
    "Order SO48213 has 3 lines, item 77120.",
    "In 1998 and 2004 it grew by 7.5% to 48213.",
    "Call 911 or 112 in need.",
    "The sum of 3 4 5 and 6 is 18.",
    "Table: 12 15 18 21 24 27 30",
    "Room B12, floor 3, seat 14a",
    "Follow @example for news at 9.",
    "Win 3-2 after 90 minutes, 45000 fans",
    "Section 4.2.1.3 describes the rest.",
    "Serial 1234567890123456 has no check digit.",
    "Coordinates 52.5200 13.4050 mark the square.",
    "It ran 1000000 times in 2.5 s on 8 cores.",
)
