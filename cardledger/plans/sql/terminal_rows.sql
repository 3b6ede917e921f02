-- Scrape batches of parallel arrays as one row per terminal.
SELECT batch_id::BIGINT AS batch_id, (i - 1)::INTEGER AS position,
  nullif(cpf_cnpj[i], '') AS cpf_cnpj,
  nullif(name[i], '') AS name,
  nullif(phone[i], '') AS phone,
  nullif(email[i], '') AS email,
  nullif(fantasy_name[i], '') AS fantasy_name,
  nullif(branch_of_activity[i], '') AS branch_of_activity,
  nullif(cep[i], '') AS cep,
  nullif(street_name[i], '') AS street_name,
  nullif(address_number[i], '') AS address_number,
  nullif(address_complement[i], '') AS address_complement,
  nullif(neighborhood_name[i], '') AS neighborhood_name,
  nullif(city_name[i], '') AS city_name,
  nullif(state_name[i], '') AS state_name,
  nullif(status[i], '') AS status,
  nullif(equipment_id[i], '') AS equipment_id,
  nullif(pdv[i], '') AS pdv
FROM (SELECT *, unnest(range(1, greatest(len(cpf_cnpj), len(name), len(phone), len(email), len(fantasy_name), len(branch_of_activity), len(cep), len(street_name), len(address_number), len(address_complement), len(neighborhood_name), len(city_name), len(state_name), len(status), len(equipment_id), len(pdv)) + 1)) AS i FROM terminal_batches)
