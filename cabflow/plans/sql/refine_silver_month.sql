SELECT * FROM clean WHERE ano = '2023' AND mes = '04'
