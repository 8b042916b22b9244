"""Names of unwanted and of wanted sites by topic, one to a comma, that the url classifier learns from.

They cover kinds of sites, not sites of any one corpus. Words that both kinds use
("free", "track", "adult") stand on both sides, so they decide nothing alone.
"""

BLOCKED_NAMES = """
gambling, gamble online, online casino, casino royale, live casino, casino bonus, blackjack, blackjack table, roulette, roulette wheel,
baccarat, craps dice, slots, slot machine, poker, poker room, holdem poker, video poker, jackpot, mega jackpot, bingo cash, keno, lotto,
lottery numbers, scratch cards, free spins, spin bonus, betting, sports betting, betting odds, bet now, live bets, best bets, bookmaker,
bookie, wager, wagering bonus, punter tips, high roller, vegas slots, big win, instant win,
porn, free porn, porn videos, porno, xxx, xxx movies, sex, sex videos, sex cams, sexy girls, sexting, nude, nude photos, nudes, naked girls,
naked cams, webcam girls, live cams, cam sex, adult cams, adult videos, adult dating, erotic, erotica, hentai, fetish, bdsm, milf, busty,
escort, escort service, hookup, hookup tonight, casual sex, swingers, stripper, striptease, hardcore, lesbian porn, anal, blowjob, playmate,
hot girls, hot singles, mail order brides, sugar daddy, onlyfans leaks,
viagra, buy viagra, generic viagra, cialis, cialis online, levitra, xanax, valium, tramadol, oxycodone, phentermine, ambien, adderall,
steroids, buy steroids, anabolic, painkillers online, diet pills, weight loss pills, slimming pills, pills no prescription, male enhancement,
penis enlargement, testosterone booster, fat burner, miracle cure, detox tea, discount meds, canadian pharmacy, rx meds, kratom, vape juice,
payday, payday loans, cash advance, fast cash, instant cash, quick loans, bad credit loans, debt relief, easy money, get rich, rich quick,
earn money fast, make money online, work from home riches, passive income secrets, forex signals, binary options, crypto giveaway, bitcoin doubler,
free bitcoin, crypto pump, ponzi, pyramid scheme, hyip, money multiplier, claim prize, prize winner, free gift card, free iphone, sweepstakes,
spam, email spam, spammer, bulk email, mass mailer, link farm, content farm, click farm, link exchange, backlinks, buy backlinks, cheap backlinks, seo backlinks,
buy followers, buy likes, fake followers, fake reviews, traffic bot, click bot, click fraud, clickbait, doorway page, parked domain, article spinner,
ads, ad server, ads server, ad network, ads network, ad tracker, adserver, adware, banner ads, popup, popup ads, popunder, pop ads, text ads,
tracker, click tracker, tracking pixel, pixel tracking, affiliate offers, affiliate clicks, retargeting, telemetry beacon,
malware, trojan, ransomware, spyware, keylogger, botnet, phishing, phishing kit, exploit kit, rootkit, stolen accounts, carding, stolen cards,
fake passport, fake id, fake diploma, counterfeit, replica watches, replica handbags, warez, crack, cracked software, crackz, keygen, serial keys,
nulled scripts, pirated movies, piracy, torrent, torrents, free torrent, camrip, cheat codes hack, hacked accounts, password cracker, darknet market,
scam, scammer, fraud, hoax, psychic hotline, essay writer cheap, sex shop, adult shop, meds shop, replica shop, cheap replica, cheap meds, cheap cigarettes
"""

ALLOWED_NAMES = """
news, daily news, city news, evening post, morning herald, world report, gazette, tribune, chronicle, free press, press review, radio, television,
broadcast, podcast, magazine, journal, weather, forecast, climate, storm watch, traffic news, roads, road works, railway, train times, bus lines,
airport, flights, ferry, harbour, harbor, shipping, cycling, bicycle, bikes, cars, motor, garage, parking, maps, atlas, travel, travel guide, tourism,
hotel, hostel, camping, beach, beads, island, mountain, hiking, trail, trail tracks, river, lake, forest, wildlife, birds, animals, pets, dogs, cats, horses,
farm, dairy farm, garden, gardening, flowers, plants, trees, seeds, weather station, essex, sussex, middlesex,
library, archive, museum, gallery, history, heritage, castle, church, cathedral, temple, monastery, charity, volunteers, foundation, community,
council, city hall, town, village, county, district, parliament, government, ministry, embassy, court, law, lawyers, justice, police, fire brigade,
school, primary school, high school, college, university, campus, academy, institute, faculty, students, teachers, education, adult education,
adult learning, sex education, courses, lessons, language, grammar, dictionary, encyclopedia, wiki, science, physics, chemistry, biology, botany,
geology, astronomy, space, planets, mathematics, math forum, statistics, research, laboratory, engineering, robotics, electronics, computer,
software, free software, open source, code, programming, developer, docs, manual, data, database, network, server, cloud, security, privacy, email,
health, health service, hospital, clinic, doctor, dentist, nurse, medicine, pharmacy, vaccine, cancer research, mental health, therapy, therapist,
analysis, analyst, fitness, weight training, yoga, running, marathon, race track, running track, athletics, football, football club, soccer, rugby,
cricket, tennis, golf, hockey, basketball, baseball, swimming, rowing, sailing, skiing, skating, climbing, chess, chess club, board games, puzzles,
card games, video games, toys, dolls, hobby, crafts, knitting, sewing, quilting, pottery, woodwork, carpentry, tools, repair, home repair, plumbing,
heating, electric, solar, energy, power, water, recycling, waste, housing, homes, house, apartment, property, estate, building, architecture,
design, interior, furniture, kitchen, cooking, recipes, family recipes, baking, bakery, bread, cake, coffee, tea, tea house, wine, brewery,
restaurant, cafe, food, vegetarian, cheese, fruit, market, grocery, shop, book shop, store, hardware store, fashion, clothing, shoes, jewelry,
watches, watch repair, handbags, music, music track, jazz, opera, orchestra, choir, piano, guitar, concert, festival, theatre, theater, dance, ballet,
film, film archive, movies, movie review, cinema, videos, video archive, photo, photography, photos, camera, art, painting, drawing, sculpture,
poetry, poems, novel, books, book review, writers, authors, publisher, reviews, comics, cartoons, humor, family, kids, girls school, boys choir,
parents, baby, children, wedding, genealogy, birthday, gift ideas, holiday, calendar, dating methods, carbon dating, business, company, industry,
factory, trade, export, bank, savings bank, money museum, credit union, insurance, pension, tax, accounting, finance, economy, economics, stock report,
jobs, careers, employment, office, union, conference, meeting, forum, club, society, association, national, international, public, local, online library,
online courses, free courses, free books, free lessons, win win policy, prize for literature, science prize, pixel art, page, links, link collection,
exchange students, work safety, fast trains, quick recipes, easy recipes, easy reading, cheap flights, cheap travel, hot springs, hot soup, live music,
live concert, best books, big history, wheel repair, table tennis, machine learning, machine tools, room plans, numbers theory, cash register history
"""
