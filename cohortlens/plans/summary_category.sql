-- Large product category restricted to the 17 summary columns, as a lookup
-- table from raw name to summary category (unlisted names pass through the
-- large-category map; anything outside the 17 becomes 'unknown').
SELECT raw, large FROM (VALUES
  ('bed_bath_table','home'),('fixed_telephony','home'),('furniture_bedroom','home'),
  ('furniture_decor','home'),('furniture_living_room','home'),
  ('furniture_mattress_and_upholstery','home'),('home_appliances','home'),
  ('home_appliances_2','home'),('home_comfort_2','home'),('home_confort','home'),
  ('housewares','home'),('kitchen_dining_laundry_garden_furniture','home'),
  ('la_cuisine','home'),('office_furniture','home'),
  ('small_appliances_home_oven_and_coffee','home'),
  ('computers','electronics_and_multimedia'),('computers_accessories','electronics_and_multimedia'),
  ('consoles_games','electronics_and_multimedia'),('electronics','electronics_and_multimedia'),
  ('small_appliances','electronics_and_multimedia'),('tablets_printing_image','electronics_and_multimedia'),
  ('telephony','electronics_and_multimedia'),
  ('garden_tools','tools_and_professional_material'),('agro_industry_and_commerce','tools_and_professional_material'),
  ('air_conditioning','tools_and_professional_material'),('construction_tools_construction','tools_and_professional_material'),
  ('construction_tools_lights','tools_and_professional_material'),('construction_tools_safety','tools_and_professional_material'),
  ('costruction_tools_garden','tools_and_professional_material'),('costruction_tools_tools','tools_and_professional_material'),
  ('home_construction','tools_and_professional_material'),('industry_commerce_and_business','tools_and_professional_material'),
  ('perfumery','health_and_beauty'),('health_beauty','health_and_beauty'),
  ('diapers_and_hygiene','baby'),('baby','baby'),
  ('audio','art_cinema_music'),('art','art_cinema_music'),('arts_and_craftmanship','art_cinema_music'),
  ('cds_dvds_musicals','art_cinema_music'),('cine_photo','art_cinema_music'),('dvds_blu_ray','art_cinema_music'),
  ('music','art_cinema_music'),('musical_instruments','art_cinema_music'),
  ('fashion_shoes','fashion'),('fashio_female_clothing','fashion'),('fashion_bags_accessories','fashion'),
  ('fashion_childrens_clothes','fashion'),('fashion_male_clothing','fashion'),('fashion_sport','fashion'),
  ('fashion_underwear_beach','fashion'),('luggage_accessories','fashion'),
  ('cool_stuff','other'),('christmas_supplies','other'),('drinks','other'),('flowers','other'),
  ('food','other'),('food_drink','other'),('market_place','other'),('party_supplies','other'),
  ('books_technical','books'),('books_general_interest','books'),('books_imported','books'),
  ('signaling_and_security','security'),('security_and_services','security')
) AS t(raw, large)
