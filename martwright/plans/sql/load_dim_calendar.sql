-- uses: days_after_run
SELECT
    tempo_sk, tempo_sk AS date_id, data, year(data)::INT AS ano, quarter(data)::INT AS trimestre,
    month(data)::INT AS mes, day(data)::INT AS dia, isodow(data)::INT AS dia_semana,
    -- Portuguese names of the months, and of the weekdays from Monday.
    ['janeiro', 'fevereiro', 'março', 'abril', 'maio', 'junho', 'julho', 'agosto', 'setembro', 'outubro', 'novembro',
     'dezembro'][mes] AS nome_mes,
    ['segunda', 'terça', 'quarta', 'quinta', 'sexta', 'sábado', 'domingo'][dia_semana] AS nome_dia
FROM days_after_run
WHERE run_no = 2
