SELECT row_id, ano_fabricacao, quantidade_veiculos, idade_veiculo FROM clean_lines
