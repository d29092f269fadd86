SELECT * FROM unified WHERE ano = '2023' AND mes = '04'
