SELECT dataset, source_id, combustivel AS "COMBUSTÍVEL", ano AS "ANO", regiao AS "REGIÃO", estado AS "ESTADO",
       jan AS "Jan", fev AS "Fev", mar AS "Mar", abr AS "Abr", mai AS "Mai", jun AS "Jun", jul AS "Jul", ago AS "Ago",
       "set" AS "Set", "out" AS "Out", nov AS "Nov", dez AS "Dez", vol_total AS "TOTAL"
FROM bronze
