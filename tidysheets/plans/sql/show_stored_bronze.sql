SELECT dataset, source_id, combustivel, ano, regiao, estado, COLUMNS('^vol_') FROM bronze
